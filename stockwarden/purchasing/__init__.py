"""Purchase orders, purchasing terms, reorder decisions and supplier performance."""
