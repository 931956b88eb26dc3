"""Extract rows from the fetched HTML of listings, laws, directives and other portals."""
