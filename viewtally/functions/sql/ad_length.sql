-- The nominal length of an ad of promo_length seconds.
CASE WHEN promo_length IS NULL OR isnan(promo_length) THEN ''
     WHEN promo_length < 12 THEN '<12S'
     ELSE ['15S', '30S', '60S', '75S', '90S', '>95']
          [1 + len(list_filter([20, 40, 65, 80, 95], lambda longest: promo_length > longest))] END
