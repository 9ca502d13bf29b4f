"""Writers for job outputs: CSV files, text batches and table stores."""
