SELECT currency, rate FROM currency_rates
