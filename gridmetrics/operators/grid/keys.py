"""Key columns that identify grids, cells, blocks, tiles and zones."""

GRID_KEY = ["grid_id"]
CELL_KEY = ["grid_id", "r", "c"]
BLOCK_KEY = ["grid_id", "top", "left"]
TILE_CORNER = ["tile_top", "tile_left"]
TILE_KEY = ["grid_id", *TILE_CORNER]
ZONE_CORNER = ["zone_top", "zone_left"]
