"""Code values used by the source systems. Comparisons are exact, including case and whitespace."""

# Claim statuses.
OPEN = "Open"
CLOSED = "Closed"
UNRESOLVED = (OPEN, "Under Review", "Reopened")
RESOLVED = (CLOSED, "Denied")

# Policy statuses.
ACTIVE = "Active"
CANCELLED = "Cancelled"

# Flags.
YES = "Y"
NO = "N"

# Validation statuses.
PASS = "PASS"
FAIL = "FAIL"

# Policy ID prefix that the claims system uses when its policy lookup fails.
ORPHAN_PREFIX = "POL9"

# Manually entered placeholders for missing numbers. Only these are matched case-insensitively after trimming.
NUMBER_SENTINELS = ("N/A", "UNKNOWN")
CREDIT_SCORE_SENTINELS = ("N/A", "UNKNOWN", "NULL")
