"""DataFrame -> DataFrame operators for the fleet indicators."""
