"""Plans: lazy DataFrame functions from raw or clean tables to clean tables and reports."""
