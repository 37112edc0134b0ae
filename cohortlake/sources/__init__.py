"""Raw readers and the versioned layer-table store."""
