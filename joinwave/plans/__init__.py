"""Join plans, defined in Python or loaded from workflow documents."""
