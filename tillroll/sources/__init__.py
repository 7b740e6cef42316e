"""The landing folder: listing, header checks, CSV scans and fetching of daily files."""
