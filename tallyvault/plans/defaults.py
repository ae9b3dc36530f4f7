"""Default job parameters. All timestamps are UTC."""

from datetime import datetime

# Logical run time for marts, snapshots and table changes.
RUN_TIME = datetime(2025, 2, 1, 12)

# Time of the operational table dump. Also the change log cutoff for the warehouse's initial load.
DUMP_TIME = datetime(2025, 1, 15)

# Sentinel run time that includes every ingested row.
END_OF_LOG = datetime.max

# End of the closed year. Earlier changes may be compacted, and the phone mart was last fully rebuilt at this time.
YEAR_START = datetime(2025, 1, 1)

# Point in time to reconstruct. It falls within the outage when changes were captured but not delivered.
OUTAGE_TIME = datetime(2024, 12, 12)

FIRST_REPORTING_YEAR = 2012
FORECAST_START = datetime(2025, 1, 18)
LOAD_USER = "warehouse_loader"
