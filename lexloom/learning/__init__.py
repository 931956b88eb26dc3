"""Models trained on the catalogue and the crawl log."""
