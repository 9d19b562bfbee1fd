"""Raw feeds, saved API responses, the live API data source and sinks."""
