"""Writers for fact tables, published results, keyed state tables and message topics."""
