SELECT * FROM (VALUES
    ('amazon', 0.150, 'retail'), ('walmart', 0.120, 'retail'), ('ebay', 0.130, 'retail'), ('etsy', 0.065, 'retail'),
    ('faire', 0.150, 'wholesale')
) AS marketplaces (channel, fee_rate, channel_type)
