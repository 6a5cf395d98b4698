"""Reports and audits. ``events`` and ``outcomes`` inputs are always curated, so they are already deduplicated."""
