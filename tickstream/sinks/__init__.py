"""Writers: plain tables, the versioned serving table, the put store and the log."""
