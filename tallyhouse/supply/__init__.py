"""Supply chain: products, bills of materials, costs, orders, stock and fulfilment."""
