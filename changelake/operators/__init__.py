"""DataFrame-to-DataFrame operators of the capture, ingest, load and report steps."""
