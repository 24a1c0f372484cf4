"""Business constants shared by the jobs.

These values define the reports and must stay exactly as written: lot names are
matched as stored in the lot dimension, movement types as stored in the gate
feed and states in the order the plate service is asked.
"""

# The four lots that the monthly reports cover, in report column order, with
# the column prefix each one gets in the wide snapshot.
REPORTED_LOTS = (
    ("Terminal 1 Parking Plaza", "t1_plaza"),
    ("Terminal 2 Parking Plaza", "t2_plaza"),
    ("Terminal 1 Valet", "t1_valet"),
    ("Terminal 2 Valet", "t2_valet"),
)
REPORTED_LOT_NAMES = tuple(name for name, _ in REPORTED_LOTS)
VALET_LOTS = ("Terminal 1 Valet", "Terminal 2 Valet")

# Gate movement types, exactly as the gate feed spells them.
ENTRY = "Entry"
REJECTION = "Rejection"
TRANSACTION = "Transaction"
EXIT = "Exit"
STAY_MOVEMENT_TYPES = (ENTRY, REJECTION, TRANSACTION, EXIT)

# Texts that feeds write where they know no plate.
PLATE_PLACEHOLDERS = ("#", "TBC", "UNKNOWN", "NONE")

# Source system tags of the unified transaction table.
BOOKING_SOURCE = "CHAUNTRY"
VALET_SOURCE = "FLASH_VALET"
GATE_SOURCE = "SKIDATA"

# Data source of the lot dimension whose valet rows are sampled.
BOOKING_DATASOURCE = "chauntry"

# States tried by the plate-to-VIN cascade, highest priority first.
STATE_PRIORITY = ("CA", "AZ", "NV", "OR", "WA")

# Monthly sample quotas per lot (95% confidence, 5% margin).
MONTHLY_QUOTAS = {
    "Terminal 1 Parking Plaza": 378,
    "Terminal 2 Parking Plaza": 381,
    "Terminal 1 Valet": 273,
    "Terminal 2 Valet": 265,
}

# Caps of the pooled sample: both valet lots share the "Valet" stratum.
POOLED_QUOTAS = {
    "Valet": 333,
    "Terminal 1 Parking Plaza": 333,
    "Terminal 2 Parking Plaza": 334,
}
BALANCED_CAP = 333

# Upper edges of the vehicle value bands; the last band is open.
VALUE_BANDS = ((20000, "under_20k"), (40000, "20k_40k"), (70000, "40k_70k"))
TOP_VALUE_BAND = "70k_plus"

# Ledger error texts written by the enrichment job.
MARKET_API_PREFIX = "market API: "
NO_CLEAN_PRICE = "average dealer retail not found"
UNKNOWN_ERROR_PREFIX = " unknown Error: "

# Condition whose dealer retail price is the vehicle's market value.
CLEAN_CONDITION = "Clean"

# Plate reads come from boxes of this detector class.
PLATE_CLASS = "License_Plate"
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "heic", "heif")
CROP_WIDTH = 600
