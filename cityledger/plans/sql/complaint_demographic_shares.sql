SELECT * FROM demographic_shares
