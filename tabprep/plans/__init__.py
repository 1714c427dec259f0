"""Composite dataflows: the preprocessing stages, the whole job and report jobs."""
