FROM {{run_lists}} WHERE age = 1
