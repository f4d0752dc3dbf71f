"""Plans: multi-step jobs composed from the operators (migration, publishing, the full run)."""
