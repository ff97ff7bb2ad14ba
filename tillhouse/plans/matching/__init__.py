"""Entity resolution for dimension members that exact matching on natural keys fails to link."""
