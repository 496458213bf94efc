"""Names shared by the whole library: measure columns, sources, horizons."""

# The ten measure columns of a daily price row, in store order.
MEASURES = [
    "price_standard",
    "price_special",
    "volume_incoming",
    "volume_stock",
    "volume_rate",
    "production",
    "scrap_input",
    "region_central",
    "region_south",
    "region_total",
]

PRICE_COLUMNS = ["price_standard", "price_special"]

# Source precedence when two landed price rows share an ingestion time: higher wins.
SOURCE_PRIORITY = {"manual": 3, "crawl": 2, "backup": 1}

# Model type codes of the level forecast store.
MODEL_TYPE_STANDARD = 2
MODEL_TYPE_SPECIAL = 4

DIRECTION_HORIZONS = [10, 30, 60]
LEVEL_HORIZONS = [10, 20, 30, 45, 60]

# Defaults used for article pages without a title block or a body block.
NO_TITLE = "제목 없음"
NO_CONTENT = "내용 없음"
