SELECT product_sk, sum(calculated_physical_qty)::BIGINT AS stock FROM recon_inventory GROUP BY ALL
