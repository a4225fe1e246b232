"""Analytics on the silver and gold layers: dividend growth, peer comparisons, yields, calendars and ticker identity."""
