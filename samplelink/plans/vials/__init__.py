"""The four stages that build the vial table: extract, link, deduplicate and backfill times."""
