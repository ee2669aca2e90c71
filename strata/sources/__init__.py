"""Raw page handling, landing and the versioned table store."""
