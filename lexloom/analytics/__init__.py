"""Reports on the catalogue and the crawl. Every function takes and returns DataFrames."""
