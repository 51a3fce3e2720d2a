SELECT * FROM next_activity WHERE game_name = 'tarnwick'
