"""Reports over the catalog tables, implemented as DataFrame transformations."""
