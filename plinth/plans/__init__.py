"""End-to-end pipelines that chain several jobs into one commit."""
