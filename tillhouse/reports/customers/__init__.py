"""Customer profile, spend and retention reports."""
