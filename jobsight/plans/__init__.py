"""Ready-to-run jobs over a data folder, and the end-to-end daily run."""
