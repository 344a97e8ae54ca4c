"""Readers and writers: landed JSON payloads, the register CSV, Parquet candidates and exports."""
