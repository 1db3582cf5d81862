"""Processing of vial lists delivered by external labs."""
