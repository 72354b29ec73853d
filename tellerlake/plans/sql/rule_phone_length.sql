SELECT * FROM refused_values WHERE rule = 'valid_phone_number_lenght'
