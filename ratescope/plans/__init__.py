"""Multi-stage plans: the whole study, and its report."""
