"""Writers: landing folders, partitioned raw tables, exports and current-state tables."""
