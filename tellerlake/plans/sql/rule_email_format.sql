SELECT * FROM refused_values WHERE rule = 'valid_email'
