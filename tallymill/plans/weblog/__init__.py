"""Load balancer log analytics: API method usage, client activity and service performance."""
