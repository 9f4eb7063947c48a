SELECT client_id, email, 'Happy Birthday from Our Team!' AS subject,
       concat('Dear ', client_name, E',\n\n', 'Wishing you a very Happy Birthday! 🎉',
              E'\n\nWarm regards,\nSales Team') AS body
FROM buyers
WHERE strftime(dob, '%m-%d') = '07-01' AND email <> ''
