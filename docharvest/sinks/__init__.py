"""Writers for the snapshot table, staging table and quarantine, with
read-back checks, and the current-state merge."""
