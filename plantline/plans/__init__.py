"""Composed plans of the pipeline layers and the stage jobs that store them."""
