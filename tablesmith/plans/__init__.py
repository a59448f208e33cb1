"""Declarative specs: validation, the step registry, the runner and a command line."""
