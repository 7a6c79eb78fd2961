"""Multi-step jobs that read sources, apply operators and write tables or outputs."""
