"""Advanced analytics for revenue, stores, products, customers, cards and baskets."""
