"""Table maintenance: merges, partial reloads, compaction and history."""
