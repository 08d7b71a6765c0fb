"""DataFrame transformations that build the raw, staging and gold tables from downloaded data."""
