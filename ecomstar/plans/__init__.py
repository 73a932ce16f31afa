"""Multi-step plans: the warehouse layers, their rebuild jobs and the dashboard refresh."""
