"""Row operators of the pipeline: normalising payloads, cleaning, conforming and loading."""
