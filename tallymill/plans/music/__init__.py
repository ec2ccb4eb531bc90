"""The music warehouse: playlist extracts, an artist catalog and a mood survey, loaded into seven keyed tables."""
