"""Record linkage between samples and captures: match decisions, quality reports and repairs."""
