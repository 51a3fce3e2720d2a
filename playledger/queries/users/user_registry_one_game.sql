SELECT * FROM next_registry WHERE game_name = 'tarnwick'
