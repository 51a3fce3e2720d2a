SELECT * FROM next_activity WHERE game_name IN ('moplings', 'quibloo')
