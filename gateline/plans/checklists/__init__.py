"""Analysis of the detail records underlying the checklist summary."""
