"""Analytics on traffic, subscribers, packages and mobility."""
