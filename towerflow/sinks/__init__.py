"""Result tables: replay-safe stream sinks and hour-replacing batch tables."""
