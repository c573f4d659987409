"""Person records across the three sources: standardisation, conflicts, duplicates and total debt."""
