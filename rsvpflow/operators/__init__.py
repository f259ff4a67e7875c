"""DataFrame-to-DataFrame operators; they serve batch and streaming frames alike."""
