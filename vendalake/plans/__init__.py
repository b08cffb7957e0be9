"""Multi-step jobs and the warehouse-folder runners."""
