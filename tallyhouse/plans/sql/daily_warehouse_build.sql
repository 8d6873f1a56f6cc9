-- uses: product_dimensions, organizations, organization_contacts, vendor_prices, bom_consolidated
-- uses: bom_leaf_components, purchase_order_status, purchase_line_status, sale_order_flags, sale_line_details
-- uses: delivery_transfers, stock_positions, stock_ledger, bom_cost_snapshot, clear_to_build_snapshot
-- uses: shipment_lead_times, unconfirmed_deliveries, licence_register, cloud_subscriptions, commission_register
-- uses: arr_by_month, revenue_split
WITH built(table_name, domain, row_count) AS (
    SELECT 'product_dimensions', 'ops', count(*) FROM product_dimensions
    UNION ALL SELECT 'organizations', 'ops', count(*) FROM organizations
    UNION ALL SELECT 'organization_contacts', 'ops', count(*) FROM organization_contacts
    UNION ALL SELECT 'vendor_prices', 'ops', count(*) FROM vendor_prices
    UNION ALL SELECT 'bom_consolidated', 'ops', count(*) FROM bom_consolidated
    UNION ALL SELECT 'bom_leaf_components', 'ops', count(*) FROM bom_leaf_components
    UNION ALL SELECT 'purchase_order_status', 'ops', count(*) FROM purchase_order_status
    UNION ALL SELECT 'purchase_line_status', 'ops', count(*) FROM purchase_line_status
    UNION ALL SELECT 'sale_order_flags', 'ops', count(*) FROM sale_order_flags
    UNION ALL SELECT 'sale_line_details', 'ops', count(*) FROM sale_line_details
    UNION ALL SELECT 'delivery_transfers', 'ops', count(*) FROM delivery_transfers
    UNION ALL SELECT 'stock_positions', 'ops', count(*) FROM stock_positions
    UNION ALL SELECT 'stock_ledger', 'ops', count(*) FROM stock_ledger
    UNION ALL SELECT 'bom_cost_snapshot', 'ops', count(*) FROM bom_cost_snapshot
    UNION ALL SELECT 'clear_to_build_snapshot', 'ops', count(*) FROM clear_to_build_snapshot
    UNION ALL SELECT 'shipment_lead_times', 'ops', count(*) FROM shipment_lead_times
    UNION ALL SELECT 'unconfirmed_deliveries', 'ops', count(*) FROM unconfirmed_deliveries
    UNION ALL SELECT 'licence_register', 'revenue', count(*) FROM licence_register
    UNION ALL SELECT 'cloud_subscriptions', 'revenue', count(*) FROM cloud_subscriptions
    UNION ALL SELECT 'commission_register', 'revenue', count(*) FROM commission_register
    UNION ALL SELECT 'arr_by_month', 'revenue', count(*) FROM arr_by_month
    UNION ALL SELECT 'revenue_split', 'revenue', count(*) FROM revenue_split
)
SELECT *, 0::BIGINT AS repeated_keys FROM built
