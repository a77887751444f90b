"""Reading landed tables, the paged order listing and landed lookup responses."""
