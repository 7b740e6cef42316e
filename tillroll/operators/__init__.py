"""DataFrame -> DataFrame steps: cleaning, staging, marts, checks, metrics and analytics."""
