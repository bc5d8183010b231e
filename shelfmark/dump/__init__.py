"""Parse the numbered lines of a text dump into records, and normalize them into table rows."""
