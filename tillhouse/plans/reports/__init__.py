"""Reports on orders with dimension keys. Strings are compared exactly, and a null country forms its own group."""
