"""Readers and writers: metering tables, series CSV files, model and threshold stores."""
